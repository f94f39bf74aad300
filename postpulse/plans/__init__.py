"""Jobs: each reads tables from a folder, runs operators and returns (or writes)
the result. A job takes the session and the folder, plus its parameters."""
