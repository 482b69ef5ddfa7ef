"""Column expressions shared by the operators. All run inside the JVM."""

from armature.functions.params import event_param, param_from_list, param_from_map, session_id, variant
from armature.functions.time import utc_date, utc_hour

__all__ = [
    "event_param",
    "param_from_list",
    "param_from_map",
    "session_id",
    "utc_date",
    "utc_hour",
    "variant",
]
