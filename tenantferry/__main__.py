from tenantferry.cli import main

main()
