"""User analytics across all topics: profiles, conversion funnel and active user counts."""
