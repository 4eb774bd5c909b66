"""In-hospital mortality and length-of-stay prediction."""
