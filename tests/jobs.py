"""Name -> job lookup for the tests (the library's own registry)."""

from slumpline.plans import jobs

JOBS = jobs()
