"""Writers: append, replace, stage, append once per key, keyed update and delete."""
