"""Complete jobs over a folder of input tables.

Every job takes the Spark session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns a DataFrame. Jobs that store tables
write them below a :class:`~armature.sinks.Warehouse`; when none is given a
fresh folder below the session's shared work folder is used.
"""
