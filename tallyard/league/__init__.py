"""Football leagues: polled JSON feeds, their archive, a star schema and team analytics."""
