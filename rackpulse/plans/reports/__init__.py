"""The two alert reports, their stages, and the pipelines that produce them from the source file."""
