"""Item sales jobs: top sellers, sales reports, and delivery addresses."""
