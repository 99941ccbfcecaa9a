"""Sources: stored tables read with declared schemas, and landed API pages."""
