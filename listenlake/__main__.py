import sys

from listenlake.cli import main

sys.exit(main())
