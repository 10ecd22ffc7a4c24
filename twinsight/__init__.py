"""Image-pair analytics on Spark for determining whether two images belong to the same class.

``plans`` provides end-to-end jobs that run on a data directory. They are built from ``operators``,
``streaming`` and ``training``, which accept any DataFrame with the required columns.
"""

__version__ = "0.1.0"
