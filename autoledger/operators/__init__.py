"""DataFrame -> DataFrame operators of the sales pipeline and its reports."""
