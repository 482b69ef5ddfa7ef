"""Names by which people are recognised in English, French, German, Spanish and Russian texts.

These lists only find names. Surrogates come from lists of their own.
"""

from __future__ import annotations

FEMALE = """
Abigail Ada Adela Adele Adriana Agatha Agnes Aisha Alba Alejandra Alexandra Alice Alicia Alina Alison Amanda Amber Amelia Amelie Amélie
Amina Amy Ana Anastasia Andrea Angela Angelika Angelina Anita Anja Anke Anna Annabelle Anne Annette Annie Antje Antoinette Antonia Ariana
Ashley Astrid Audrey Aurora Aurélie Ava Barbara Beate Beatrice Beatriz Belinda Bernadette Bertha Beth Betty Beverly Bianca Birgit Blanca
Brenda Bridget Brigitte Britta Camila Camille Candace Carla Carmen Carol Carolina Caroline Carolyn Catherine Cathy Cecilia Celia Chantal
Charlotte Chloe Chloé Christa Christiane Christina Christine Cindy Claire Clara Claudia Clémence Colleen Concepción Connie Consuelo
Cristina Cynthia Céline Dagmar Daniela Danielle Deborah Debra Denise Diana Diane Dolores Donna Dora Doris Dorothea Dorothy Edith Eileen
Elaine Eleanor Elena Elisa Elisabeth Elise Eliza Elizabeth Elke Ella Ellen Elodie Élodie Elsa Emilia Emily Emma Erica Erika Esmeralda
Esperanza Estelle Esther Eugenia Eva Evelyn Fatima Fatma Felicia Fernanda Fiona Florence Frances Francesca Franziska Françoise Frieda
Gabriela Gabriele Gabrielle Geneviève Georgia Geraldine Gerda Gertrud Gina Giulia Gisela Gladys Gloria Greta Gudrun Guadalupe Gwendolyn
Hannah Hanna Harriet Heather Heidi Heike Helen Helena Helene Helga Henrietta Hélène Hilda Hildegard Ida Ilse Imogen Ines Inés Inge Ingrid
Irene Irina Iris Irma Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmine Jean Jeanne Jenna Jennifer Jenny Jessica Jill
Joan Joanna Johanna Josefina Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Jutta Karen Karin Karina Katarina Kate
Katharina Katherine Kathleen Kathrin Kathryn Katie Katja Katrin Kayla Kelly Kerstin Kimberly Kirsten Kristen Kristin Kristina Lara Latoya
Laura Lauren Laurence Lea Leah Lena Leonie Leslie Leticia Lidia Lillian Linda Lisa Liselotte Lois Lorena Lori Lorraine Louise Lucia Lucía
Lucie Lucy Luisa Luise Lydia Léa Madeleine Madison Magdalena Maja Mandy Manon Manuela Marcia Margaret Margarita Margarete Margot Maria
María Marianne Marie Marina Marion Marisol Marlene Marta Martha Martina Mary Mathilde Matilda Maureen Megan Melanie Melissa Mercedes Mia
Michelle Mildred Miriam Molly Monica Monika Monique Mónica Nadia Nadine Nancy Naomi Natalia Natalie Nathalie Nicole Nina Nora Norma
Océane Olga Olivia Paloma Pamela Patricia Paula Pauline Peggy Penelope Petra Phyllis Pilar Priya Rachel Ramona Raquel Rebecca Regina
Renate Renée Rita Roberta Rocío Rosa Rosalie Rosemary Roxanne Ruth Sabine Sabrina Samantha Sandra Sara Sarah Shannon Sharon Sheila Shirley
Silke Silvia Simone Sofia Sofía Sonia Sonja Sophia Sophie Stefanie Stella Stephanie Stéphanie Susan Susana Susanne Suzanne Svetlana Sylvia
Sylvie Tamara Tammy Tania Tanja Tara Tatiana Teresa Theresa Tiffany Tina Tracy Ulrike Ursula Ute Valentina Valeria Valerie Valérie Vanessa
Vera Veronica Veronika Verónica Victoria Viktoria Violeta Virginia Virginie Vivian Wanda Wendy Wilhelmina Ximena Yasmin Yolanda Yvonne
Zoe Zoé
""".split()

MALE = """
Aaron Abdul Abraham Adam Adolfo Adrian Adrián Ahmed Alain Alan Albert Alberto Alejandro Alexander Alexandre Alexei Alfonso Alfred Alfredo
Ali Allan Allen Alois Alvaro Álvaro Andre Andreas Andrew Andrés André Andy Anthony Antoine Anton Antonio Armando Arnaud Arnold Arthur
Arturo Axel Barry Bastian Benedikt Benjamin Benoît Bernard Bernd Bernhard Bertrand Björn Brandon Brendan Brett Brian Bruce Bruno Bryan
Byron Calvin Cameron Carl Carlos Cecil Cesar César Charles Chris Christian Christoph Christophe Christopher Claude Clemens Clifford
Clément Colin Connor Cornelius Craig Curtis Cyril Damien Daniel Darren David Dennis Derek Detlef Didier Diego Dieter Dietrich Dirk Dmitri
Dominic Dominik Dominique Donald Douglas Duncan Dustin Dylan Eberhard Edgar Eduardo Edward Edwin Elias Elijah Emilio Emmanuel Enrique Eric
Erich Erik Ernesto Ernst Ethan Étienne Eugene Fabian Fabien Federico Felipe Felix Ferdinand Fernando Florian Francis Francisco Franck
François Fred Frederick Friedrich Fritz Frédéric Gabriel Gareth Gary Gaspard Geoffrey George Georg Georges Gerald Gerardo Gerhard Gilbert
Gilles Giovanni Gonzalo Gordon Gottfried Graham Gregor Gregory Guido Guillaume Guillermo Gustav Gustavo Guy Gérard Günter Günther Hans
Harald Harold Harry Hartmut Hassan Heiko Heinrich Heinz Helmut Hendrik Henri Henry Herbert Hermann Horst Howard Hugo Hugues Humberto Ian
Ibrahim Ignacio Igor Ingo Isaac Ivan Iván Jacob Jacques Jaime Jakob James Jan Jared Jason Javier Jeff Jeffrey Jens Jeremy Jerome Jerry
Jesse Jesús Jim Jimmy Joachim Joaquín Joe Joel Johann Johannes John Johnny Jonas Jonathan Jordan Jorge Jose Josef Joseph Joshua José João
Juan Jules Julian Julien Julio Justin Jérôme Jörg Jürgen Kai Karl Karsten Keith Kenneth Kevin Klaus Konrad Konstantin Kurt Kyle Lars
Laurent Lawrence Leo Leon Leonard Leonardo Leopold Lewis Liam Logan Lorenzo Lothar Louis Luc Luca Lucas Ludwig Luigi Luis Lukas Luke
Léon Malcolm Manfred Manuel Marc Marcel Marco Marcos Marcus Mario Marius Markus Martin Marvin Mateo Mathias Mathieu Matthew Matthias
Maurice Mauricio Max Maxime Maximilian Mehmet Melvin Michael Michel Miguel Mike Mohamed Mohammed Moritz Muhammad Nathan Nathaniel Neil
Nicholas Nicolas Nicolás Nigel Niklas Noah Norbert Norman Oleg Oliver Olivier Omar Oscar Oskar Otto Owen Pablo Pascal Patrice Patrick Paul
Pedro Peter Philip Philipp Philippe Phillip Pierre Rafael Rainer Ralf Ralph Ramón Randy Raphael Raphaël Raul Raúl Raymond Reinhard René
Ricardo Richard Robert Roberto Robin Rodney Rodrigo Roger Roland Rolf Roman Ronald Rory Ross Rubén Rudolf Rupert Russell Ryan Rémi Salvador
Sam Samuel Santiago Scott Sean Sebastian Sebastián Sergei Sergio Seth Shane Shaun Siegfried Simon Stanley Stefan Stephan Stephen Steve
Steven Stuart Stéphane Sven Sébastien Ted Terrence Terry Theo Theodor Theodore Thibault Thierry Thomas Thorsten Tim Timo Timothy Tobias
Todd Tom Tomás Tony Torsten Travis Trevor Tristan Tyler Udo Ulrich Uwe Valentin Vernon Victor Vincent Vladimir Volker Walter Warren Wayne
Werner Wilhelm William Willy Winston Wolfgang Xavier Yannick Yves Yuri Zachary
""".split()

CYRILLIC_FEMALE = """
Александра Алина Алиса Алла Анастасия Анжела Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Евгения
Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария
Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Римма Светлана София Софья Тамара Татьяна Ульяна Юлия Яна
""".split()

CYRILLIC_MALE = """
Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав
Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Матвей Михаил
Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Юрий Яков Ярослав
""".split()

#: First names that are also everyday words: they count only before a known surname.
DOUBTFUL = """
April August Autumn Bill Bob Chase Christian Daisy Dawn Dean Drew Earl Faith Frank Grace Grant Hazel Holly Hope Hunter Ivy Jack Jordan
Joy June Lily Mark Mason May Mercedes Nick Rob Roman Rose Ruby Santiago Salvador Sky Summer Victoria Virginia Florence Georgia Madison
Violet Will Надежда Вера
""".split()

#: Surnames that are no everyday words, which mark the capitalised word before them as a first name.
SURNAMES = """
Adams Alvarez Álvarez Anderson Andersson Bailey Bauer Becker Bennett Bernard Bianchi Bonnet Brooks Campbell Carter Castillo Castro Chevalier
Clarke Collins Davies Davis Diaz Díaz Dubois Dupont Durand Edwards Evans Fernandez Fernández Fischer Fontaine Fournier Garcia García Garnier
Girard Gomez González Gonzalez Gómez Gonzales Griffin Gutierrez Gutiérrez Hansen Harris Harrison Hernandez Hernández Hoffmann Hofmann Hughes
Ivanov Jackson Jenkins Jensen Jimenez Jiménez Johansson Johnson Jones Kaufmann Keller Kennedy Khan Koch Kowalski Krause Krüger Lambert Lefebvre
Lefèvre Lehmann Leroy Lopez López Maier Martinez Martínez Mayer McCarthy McDonald Meier Mendoza Mercier Meyer Mitchell Moreau Morales Moreno
Morgan Morris Murphy Müller Muñoz Navarro Nelson Nguyen Nielsen O'Brien O'Connor Olsen Ortiz Patel Perez Pérez Perrin Petersen Peterson Petrov
Phillips Ramirez Ramírez Ramos Reynolds Richardson Rivera Roberts Robertson Robinson Rodriguez Rodríguez Rogers Romero Rossi Rousseau Ruiz
Sanchez Sánchez Sanders Schmid Schmidt Schmitt Schmitz Schneider Scholz Schröder Schubert Schulz Schulze Schwarz Simmons Singh Smirnov Smith
Sullivan Svensson Thompson Torres Vargas Vasquez Vázquez Wagner Watson Weber Werner Wilson Williams Williamson Zimmermann
""".split()

#: Surnames that are everyday words too: they only confirm a doubtful first name.
COMMON_SURNAMES = """
Baker Bell Black Blanc Brown Cook Cooper Cox Fox Gray Green Hall Hill Hunt King Klein Lang Lee Long Martin Miller Moore Parker Petit Price
Reed Richter Scott Shaw Stone Taylor Thomas Turner Twain Walker Ward White Wolf Wood Wright Young
""".split()
CYRILLIC_SURNAME_ENDINGS = ("ов", "ова", "ев", "ева", "ёв", "ёва", "ский", "ская", "енко")

#: Capitalised words that begin sentences or phrases and are no first names.
OPENERS = """
A After Also An And As At Before But By Dear Did For From He Her His How If In It Its Le La Les Like My New No Not Of On Or Our She So That The
Their Then They This To Until We What When Where While Who Why With Yet You Your Au Aux Avec Ce Cette Chez Dans De Des Du En Et Il Elle Mais
Par Pour Sur Un Une Am Auch Auf Aus Bei Das Dem Den Der Die Ein Eine Er Es Für Im Ist Mit Nach Sie Und Von Vor Wie Zu Zum Zur Al Como Con Del
El Los Las Para Pero Por Que Se Sin Su Y В Во Да Для Если За И Из К Как Когда На Но О Об От По При С Со Так То У Что Это
""".split()

#: Words after which a name follows.
INTRODUCTIONS = [
    "y name is", "m'appelle", "m’appelle", "ch heiße", "ein Name ist", "e llamo", "i nombre es", "еня зовут", "igned by", "incerely,", "egards,",
    "ordialement,", "freundlichen Grüßen", "tentamente,", "С уважением,",
]
