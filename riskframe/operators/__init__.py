"""DataFrame-to-DataFrame operators of the fraud study."""
