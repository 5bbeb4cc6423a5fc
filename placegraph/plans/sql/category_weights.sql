SELECT *
FROM (
    VALUES ('Théâtre', 30), ('Danse', 12), ('Musique', 8), ('Cirque & Arts de la rue', 5),
        ('Performance', 5)
) weights (category, weight)
