"""Text jobs: word counts over a chat stream and phrase counts over a corpus."""
