"""The warehouse jobs and reports, each also available as a function of (session, input folder)."""
