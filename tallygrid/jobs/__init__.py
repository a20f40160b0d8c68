"""Jobs that read and write files. They combine ``sources`` with ``operators``."""
