from offermill.cli import main

main()
