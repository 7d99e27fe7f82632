from fleetsnap.cli import main

main()
