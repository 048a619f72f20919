"""DataFrame → DataFrame operators: the reusable building blocks of every job."""
