import sys

from rimeforge.cli import main

sys.exit(main())
