"""What every layer needs from the cluster: a session, paths, working space and size checks."""
