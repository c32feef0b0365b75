from eventweir.cli import main

main()
