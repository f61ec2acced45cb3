from regvault.cli import main

main()
