"""The jobs. Each module groups the jobs over one kind of input; every job returns a DataFrame."""
