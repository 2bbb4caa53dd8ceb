from logwarden.plans.run import main

main()
