"""Run individual sync steps over the whole shop to debug how a record was derived."""
