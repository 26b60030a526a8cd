from flightmart.cli import main

main()
