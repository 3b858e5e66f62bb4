"""String, numeric and datetime column expressions. Invalid input returns null and never raises."""
