"""DataFrame -> DataFrame operators. None starts a session or collects rows."""
