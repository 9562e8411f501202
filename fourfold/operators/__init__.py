"""DataFrame -> DataFrame analyses, one module per data family.

Operators never create or stop a session, never collect, and use no RDD;
they compose with ``DataFrame.transform``.
"""
