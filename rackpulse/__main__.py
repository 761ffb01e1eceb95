from rackpulse.cli import main

main()
