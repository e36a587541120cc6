"""fareline: monthly taxi-trip files to checked daily business metrics, on Spark.

Layers: landing rows -> bronze (widened codes, lineage) -> silver (standard
names, derived date and duration, validity flag) -> gold (daily revenue and
payment mix), with quality checks, schema-drift reports, dashboard queries and
streaming variants. Every operator is a DataFrame function; see the
subpackages ``operators``, ``sources``, ``functions``, ``plans`` and
``streaming``.
"""

__version__ = "0.1.0"
