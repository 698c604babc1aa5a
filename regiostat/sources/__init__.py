"""Sources: input tables read with declared schemas, and the archived API responses."""
