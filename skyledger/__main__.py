import sys

from skyledger.cli import main

sys.exit(main())
