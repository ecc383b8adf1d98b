"""DataFrame operators of the invoice intake."""
