"""DataFrame-to-DataFrame operators of the ride job set."""
