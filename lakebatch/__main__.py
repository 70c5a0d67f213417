import sys

from lakebatch.cli import main

sys.exit(main())
