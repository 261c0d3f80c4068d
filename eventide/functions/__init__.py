"""Column functions (``text``) and extension points for Python logic (``udfs``)."""
