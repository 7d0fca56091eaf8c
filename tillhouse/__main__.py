"""Entry point for ``python -m tillhouse <job> ...``, also usable as a ``spark-submit`` script."""

import sys

from tillhouse.commands import main

if __name__ == "__main__":
    sys.exit(main())
