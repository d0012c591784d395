"""Plans that compose operators into stages, and the jobs that run those stages on an input folder."""
