"""Jobs and query plans: the entry points a scheduler or an analyst calls."""
