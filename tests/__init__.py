import os

# The tests multiply small matrices while Spark saturates every core, so extra BLAS threads would only add contention.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
