"""Reading and writing record logs."""
