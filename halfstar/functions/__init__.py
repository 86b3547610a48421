"""Column expressions for ratings, date parts, movie titles, genres and JSON values."""
