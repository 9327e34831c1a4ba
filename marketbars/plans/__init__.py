"""The warehouse's named jobs and reports, composed from the operators."""
