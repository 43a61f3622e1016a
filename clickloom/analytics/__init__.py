"""DataFrame transformations for reports on videos, users, journeys, audiences and late data."""
