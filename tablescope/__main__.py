"""``python -m tablescope``: run a command (``tablescope.commands``) or a job over a data folder (``tablescope.jobs``)."""

import sys

from tablescope import commands, jobs

if len(sys.argv) > 1 and sys.argv[1] in commands.COMMANDS:
    sys.exit(commands.main(sys.argv[1:]))
sys.exit(jobs.main())
