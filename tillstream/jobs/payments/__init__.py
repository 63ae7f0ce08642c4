"""Peer-to-peer payment jobs: blocklist screening, account balances, and fraud detection."""
