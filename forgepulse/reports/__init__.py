"""Activity reports on peak times, users and repositories."""
