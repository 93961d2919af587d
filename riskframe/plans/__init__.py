"""Jobs taking a session and a data folder and returning a DataFrame."""
