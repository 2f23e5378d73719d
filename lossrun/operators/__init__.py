"""DataFrame operators of the claims job; each returns a lazy DataFrame."""
