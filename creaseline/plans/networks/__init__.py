"""Graph jobs over players and teams: connected components and ratings."""
