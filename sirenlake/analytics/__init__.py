"""Read-only analyses. Each is a function of a session and the folder that holds the input tables."""
