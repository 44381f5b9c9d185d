"""Reading staging inputs and publishing versioned tables."""
