"""DataFrame transforms over reports, messages, points and trips."""
