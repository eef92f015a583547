"""Jobs: each reads a snapshot folder, runs operators and publishes results."""
