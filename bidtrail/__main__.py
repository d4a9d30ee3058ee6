import sys

from bidtrail.cli import main

sys.exit(main())
