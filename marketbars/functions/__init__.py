"""Column expressions shared by the jobs, and the profile-page parser."""
