"""The thirteen monthly reports, published individually or as a batch."""
