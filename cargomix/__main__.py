import sys

from cargomix.cli import main

sys.exit(main())
