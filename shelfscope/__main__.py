import sys

from shelfscope.cli import main

sys.exit(main())
