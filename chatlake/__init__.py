"""chatlake: chat-history dumps turned into typed tables and byte-stable archives with Spark.

Operators are ``DataFrame -> DataFrame`` functions built from Spark's own
expressions.  ``chatlake.plans.jobs`` runs them over a folder of input tables.
"""

TOOL_NAME = "chat-archiver"
TOOL_VERSION = "0.1.0"
SCHEMA_VERSION = 1

__all__ = ["TOOL_NAME", "TOOL_VERSION", "SCHEMA_VERSION"]
