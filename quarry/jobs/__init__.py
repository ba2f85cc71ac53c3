"""``spark-submit`` entry points; each module has ``run(...)`` and ``main(argv)``."""
