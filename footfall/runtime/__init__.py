"""What every job needs from the cluster: the session, shared scratch space and size limits."""
