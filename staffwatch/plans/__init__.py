"""Job plans: each function takes a session and the folder holding the stored tables,
reads what it needs, and returns the job's result as a DataFrame (nothing is collected)."""
