"""Shopping cart jobs: abandonment detection, reminders and cart size tracking."""
