"""Column expressions built from Spark's built-in functions (no Python UDFs)."""
from storelens.functions.timefns import local_day, local_wall_time

__all__ = [ "local_day", "local_wall_time"]
