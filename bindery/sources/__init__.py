"""Reading the shop's tables and logs, and writing versioned state."""
